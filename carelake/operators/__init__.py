"""DataFrame -> DataFrame operators over the clinical tables."""
