"""Writers: CSV reports, run manifests and table snapshots."""
