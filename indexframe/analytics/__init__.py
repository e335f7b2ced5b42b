"""DataFrame transformations to validate and analyse downloads, sheets and the long-format archive."""
