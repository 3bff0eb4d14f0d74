"""Address services built on a release: labels, select lists, validation, lookup and geocoding."""
