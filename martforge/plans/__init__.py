"""Composed jobs: the star schema, loads, the daily run, and the named
queries that each take a Spark session and a landing-zone folder."""
