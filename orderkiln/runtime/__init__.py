"""What every job needs from its surroundings: a session, files and shared working space."""
