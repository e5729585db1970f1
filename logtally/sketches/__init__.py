"""Approximate aggregations using mergeable sketches whose size is bounded regardless of traffic volume."""
