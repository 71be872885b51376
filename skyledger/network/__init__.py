"""Graph queries over routes, journeys and linked accounts."""
