"""Recovery drills: inject job failures to verify that no data is lost on a given storage system."""
