"""Jobs of the monitoring platform, each a function of a session and a table folder."""
