"""Reliability reports over validated incidents."""
