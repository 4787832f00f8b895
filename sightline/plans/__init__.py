"""The jobs of the domain, composed from the generic operators."""
