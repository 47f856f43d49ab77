"""DataFrame -> DataFrame steps. None of them collects row-level data."""
