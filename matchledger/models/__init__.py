"""Transform raw tables into the star schema: typed layers, dimensions, facts and standings."""
