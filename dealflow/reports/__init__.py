"""The four standard reports: sales velocity, upsell queue, win-rate elasticity and score validation."""
