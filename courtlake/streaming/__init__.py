"""Structured Streaming versions of the loads that must keep up with arrivals."""
