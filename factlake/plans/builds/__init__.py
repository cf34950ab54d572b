"""Jobs that publish the marts: full builds, scheduled refreshes and incremental updates."""
