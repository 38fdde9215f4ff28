"""Where data comes from and goes to: tables, the topic, stores, the webhook."""
