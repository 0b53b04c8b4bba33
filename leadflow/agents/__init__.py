"""Agent definitions: the prompts, tools and output payloads of each agent."""
