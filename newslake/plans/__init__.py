"""Read-only reports, audits and analyses over the store and the raw deliveries."""
