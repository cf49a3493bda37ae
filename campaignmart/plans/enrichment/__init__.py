"""Join responses to account features, write back the broadband group and monitor the features."""
