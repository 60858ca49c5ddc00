"""Facility metadata derived from the readings: version history, identities and service periods."""
