"""Models trained on analyst verdicts and payment behaviour."""
