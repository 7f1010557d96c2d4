"""Load, validate and export the site's text files."""
