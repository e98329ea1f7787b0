"""Validation of job settings before any data is read or written."""


class MissingSettingsError(ValueError):
    """Raised when required settings are missing or empty. Lists all so they can be fixed at once."""

    def __init__(self, names: list[str]):
        super().__init__(f"Missing required settings: {', '.join(names)}")
        self.names = names


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingsError` if any given setting is None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingsError(missing)
