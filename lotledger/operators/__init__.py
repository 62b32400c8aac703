"""DataFrame-to-DataFrame operators that do not depend on file paths or the current time."""
