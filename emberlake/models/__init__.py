"""Models trained on incident history for triage, estimation, clustering and retrieval."""
