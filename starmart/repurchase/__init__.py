"""90-day repurchase prediction: labels, features, model training and scoring."""
