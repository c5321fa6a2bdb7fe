"""Writers for the job's outputs: counter store, outcome table, fact table, quarantine, saved offsets."""
