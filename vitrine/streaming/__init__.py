"""Incremental processing of catalogue files as they are delivered."""
