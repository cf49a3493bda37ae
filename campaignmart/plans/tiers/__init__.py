"""Mobile promotion tier repair for the weekly snapshots, and tier reports."""
