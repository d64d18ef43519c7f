"""Jobs that load Bronze and build, validate and publish Silver and Gold."""
