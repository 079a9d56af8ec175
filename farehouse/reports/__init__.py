"""Build the eighteen standard reports and publish them as a single release."""
