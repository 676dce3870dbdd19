"""Models of normal card activity."""
