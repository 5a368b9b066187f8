"""DataFrame operators over bar and feature tables."""
