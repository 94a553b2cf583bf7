"""Jobs: full refresh from the archives, dashboard load-or-rebuild, static report datasets."""
