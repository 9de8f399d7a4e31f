"""A small table of labelled addresses to fit the address model on.

The site names are made up in the manner of real ones.  Every name occurs
under every domain and language folder, with and without a subdomain, so only
the name tells allowed and blocked sites apart.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

ALLOWED = """
    alpine-huts antwerp-museum astronomy-club baker-street bergzeitung birdwatch bookshelf botanica bridge-school
    cantabria-hoy carpentry chess-corner cinema-notes city-library coastal-weather cookbook cycling-north daily-herald
    dentist-miller dorfladen ecole-du-parc engineering-forum fahrplan farmers-market film-archive fjordline forest-walks
    gardening geschichte grammar-guide hannover-news harbour-times health-service herbarium highland-school history-today
    hospital-info jardin-botanique journal-du-nord kitchen-table knitting la-gaceta landscape-photo le-marche lighthouse
    linguistics local-council maths-lessons meteo-sud mountain-rescue movie-reviews museo-naval music-theory nachrichten
    northern-theatre open-lectures orchestra parents-evening philosophy photo-diary physics-notes poetry-reading
    railway-history recipes river-trust science-weekly sculpture soccer-report software-manual south-university
    stadtbibliothek street-maps swimming-team teaching-tools the-observer tierheim translation travel-stories
    university-press vegetables village-hall volunteers weather-station wildlife woodland-trust worldatlas youth-hostel
""".split()

BLOCKED = """
    777-slots ad-server adclicks adult-chat adult-videos adserve banner-ads best-casino best-viagra bet-now betting-tips
    big-jackpot bonus-bets buy-followers buy-pills casino-bonus casino-royal cheap-loans cheap-meds cheap-replica
    click-tracker crypto-doubler diet-pills discount-pills email-spam escort-girls fast-cash free-casino free-spins
    gambling-club get-rich-quick hot-singles instant-loans jackpot-city keygen-crack link-farm live-bets lucky-slots
    mega-casino miracle-cure no-prescription online-pharmacy payday-loans pharma-discount pixel-track poker-stars
    popup-ads porn-tube replica-watches roulette-win seo-links sex-cams slot-machine spam-links spambot sports-bets
    track-clicks user-tracking viagra-shop warez-download web-spam win-money win-prizes xxx-movies xxx-videos
""".split()

DOMAINS = ("example.com", "example.net", "example.org")
LANGUAGES = ("de", "en", "es", "fr")
SUBDOMAINS = ("", "www.", "m.", "blog.")


def labelled_sites(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``allow`` of made-up addresses."""
    rows = [
        (f"{SUBDOMAINS[(at + k) % len(SUBDOMAINS)]}{name}.{domain}", f"/{language}/{1000 + (at * 997 + k * 613) % 9000}", allow)
        for names, allow in ((ALLOWED, True), (BLOCKED, False))
        for at, name in enumerate(names)
        for k, (domain, language) in enumerate(product(DOMAINS, LANGUAGES))
    ]
    return spark.createDataFrame(rows, "host string, path string, allow boolean")
