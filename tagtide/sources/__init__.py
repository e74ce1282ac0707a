"""Input sources: data directories, message topics and replays of stored rows."""
