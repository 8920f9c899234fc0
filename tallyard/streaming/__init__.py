"""Election-night streaming jobs that incrementally update stored tables as files arrive."""
