"""Readers of raw inputs: trip extracts, JSON feeds, calendar sheets and station snapshots."""
