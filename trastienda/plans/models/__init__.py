"""Pattern mining and predictive models built on historical sales."""
