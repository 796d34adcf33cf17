"""Jobs over the platform's tables. Each job takes a session and a table folder."""
