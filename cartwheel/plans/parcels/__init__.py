"""The latest-status snapshot, the parcel lifecycle table and their component transformations."""
