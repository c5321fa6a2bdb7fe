"""Whole-job plans: the batch backfill and the replay-safe loads into the job's stores."""
