"""Patient monitoring: heartbeats, temperatures and the alerts raised from them."""
