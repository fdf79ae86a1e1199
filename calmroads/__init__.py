"""Find the road segments in OpenStreetMap data that qualify for a 30 km/h limit, using Apache Spark."""

from calmroads.rules import Rules

__all__ = ["Rules"]
