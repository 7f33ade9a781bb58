"""Jobs over the session-service tables, one function per report or audit."""
