"""Jobs that process the machine state log and its spells (out-of-service periods)."""
