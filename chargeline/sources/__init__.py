"""Readers for the log, the region file, saved offsets, counter dumps and the outcome table."""
