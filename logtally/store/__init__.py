"""The encoded store: a URL dictionary, time-sorted chunks of (epoch second, URL ID) rows, and one header per chunk."""
