"""Plans that read and write storage: the summary store, loads, backfills and exports."""
