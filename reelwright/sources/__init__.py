"""Read input deliveries and publish outputs."""
