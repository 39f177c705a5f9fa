"""Plans for the fetcher: which requests to send to the provider, when, and at what cost."""
