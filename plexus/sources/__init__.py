"""Sources: turning raw input lines and feed messages into typed tables."""
