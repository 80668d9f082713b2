"""Registry of providers and their page layouts. To add a provider, create a module for it and register it here."""

from venuelake.providers import google, grubhub, tripadvisor, ubereats, yelp

PROVIDERS = {
    module.PROVIDER.name: module.PROVIDER
    for module in (google, grubhub, tripadvisor, ubereats, yelp)
}
