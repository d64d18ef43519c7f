"""Validate externally supplied names before they are used in paths."""

import re

# Batch and version IDs: a letter or digit, then letters, digits, underscores and hyphens.
SAFE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class UnsafeNameError(ValueError):
    """Raised when a name could allow path traversal."""


def is_safe_name(name: object) -> bool:
    """Return whether ``name`` is safe to use as a single path component."""
    return isinstance(name, str) and SAFE_NAME.fullmatch(name) is not None


def require_safe_name(name: str, label: str) -> str:
    """Validate and return ``name``, using ``label`` to describe it in the error message."""
    if not is_safe_name(name):
        raise UnsafeNameError(
            f"The {label} {name!r} does not match {SAFE_NAME.pattern}"
        )
    return name
