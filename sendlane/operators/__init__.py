"""DataFrame -> DataFrame operators for logs, reports, messages and experiments."""
