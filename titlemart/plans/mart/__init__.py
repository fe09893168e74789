"""The normalised relational model: 18 tables centred on the game table."""
