"""Command-line interface. See ``python -m botsieve --help``."""
