"""Reports and analyses as DataFrame transformations. `hearthstat.jobs` runs them on files."""
