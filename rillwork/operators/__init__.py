"""DataFrame-to-DataFrame operators that can be chained with ``DataFrame.transform``."""

from collections.abc import Collection


def validate_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")
