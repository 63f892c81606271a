"""DataFrame-to-DataFrame operators over logs, incidents and chat turns."""
