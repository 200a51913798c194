"""DataFrame-to-DataFrame operators for keyed event-time windows."""
