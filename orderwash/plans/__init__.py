"""Plans: which files a run processes (the landing-zone watcher) and the runs themselves."""
