"""Jobs that take in rows as they arrive, each row once, and can stop and go on at any time."""
