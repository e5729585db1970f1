"""Entry point for ``python -m logtally``; see :mod:`logtally.cli`."""

import sys

from logtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
