"""Jobs with configurable input and output paths, also exposed as `python -m aislewise` commands."""
