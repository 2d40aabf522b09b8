"""Small models that are fitted on a bounded sample and then travel with the tasks that apply them."""
