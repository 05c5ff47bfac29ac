"""Models fitted on the flight tables: error scores, traffic profiles and route vectors."""
