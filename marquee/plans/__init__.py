"""Jobs over stored tables: each takes a session and a catalog folder."""
