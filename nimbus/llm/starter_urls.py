"""URLs to start the URL filter with, made up and labelled by hand. Add your own as you judge more."""

BLOCK = """
http://www.royal-casino.com/play/slots
https://casino-bonus.net/free-spins
https://online-casino-games.org/win
http://m.luckycasino.biz/jackpot/today
https://poker-room.com/win-money
https://www.bestbets.net/odds/free-bet
http://sports-betting.info/bets/tips
https://bet-and-win.com/free-bets
https://freebets24.org/signup-bonus
http://win-big-prizes.com/claim/prize
https://free-iphone-win.net/claim
http://www.cheap-viagra.com/order-pills
https://pills-online.net/buy/cheap
http://cheapmeds.biz/pills/no-prescription
https://diet-pills-shop.com/buy-now
https://www.buy-cheap-watches.net/replica
http://replica-bags.org/cheap/sale
https://adult-videos.com/xxx/watch
http://www.adultdating.net/hookup
https://xxx-cams.org/live/adult
http://hot-sex-chat.com/adult/girls
https://freeporn.biz/videos/sex
http://ads.adserver.net/banner/click
https://ads-network.com/click
http://track.clickads.org/pixel
https://adtracking.net/tracker/redirect
http://www.tracker-ads.com/popup
https://pop-ads.info/click/track
http://spam-links.net/seo/backlinks
https://linkfarm.org/buy-links/cheap
http://seo-spam.com/farm/links
https://content-farm.net/spun-articles
http://payday-loans-fast.com/apply/cash
https://easy-cash-loan.net/no-credit-check
http://crack-keygen.org/download/serial
http://www.spammers.org/mail/bulk
https://spamblog.com/guest-posts
http://article-farms.com/spun/cheap
https://warez-downloads.net/crack
"""

ALLOW = """
https://www.morningherald.com/world/elections
http://news.thenorthern.org/politics/budget
https://www.citytimes.net/local/transport
https://en.thedailyreader.com/opinion/letters
http://www.statelibrary.org/catalogue/history
https://university-press.org/journals/physics
http://maths.northshore.net/lectures/algebra
https://www.openlectures.com/en/chemistry
http://docs.sparrowdb.org/reference/functions
https://developer.riverlang.org/tutorial/loops
https://blog.codingnotes.net/python/generators
http://m.thegarden.com/plants/roses
https://www.kitchenstories.net/recipes/bread
http://blog.grandmascooking.org/soup/lentils
https://thehikers.com/en/trails/mountains
http://www.travelnotes.org/fr/bretagne
https://reisen-und-wandern.net/de/alpen
http://www.stadtzeitung.org/de/kultur/theater
https://www.journaldunord.com/fr/societe
http://elmuseo.org/es/historia/arte
https://noticiasdelsur.net/es/economia
http://www.birdwatching.org/species/heron
https://astronomy.thestation.net/planets/saturn
http://www.weatherstation.com/forecast/rain
https://health.thehospital.org/conditions/asthma
http://medicine.eastuniversity.net/research/vaccines
https://www.footballreport.com/match/results
http://chess.thinkers.org/openings/italian
https://m.filmreview.net/drama/2019
http://www.musicandmore.com/concerts/jazz
https://blog.thewriter.org/short-stories/winter
http://forum.woodworking.net/thread/1234
https://www.townhall.org/services/passport
http://law.theinstitute.com/cases/contracts
https://encyclopedia.theworld.org/wiki/volcano
http://shop.thebookstore.net/novels/classics
https://www.bicyclerepair.com/guides/brakes
http://children.readingtime.org/tales/fox
https://www.countryalmanac.net/harvest/wheat
http://animals.thezoo.com/elephants/feeding
https://thehouse.org/history/architecture
http://www.trainstation.net/timetable/north
https://nation.thereport.com/education/schools
http://blog.thornton.org/photography/lenses
https://wetter.dienstag.net/de/vorhersage
http://www.lanation.org/fr/sciences/climat
https://whales.ocean.net/research/migration
http://handmade.thestudio.com/knitting/scarf
https://www.thethinktank.org/papers/housing
http://archaeology.thefield.net/digs/bronze
https://m.theatretickets.com/plays/autumn
http://www.computing.org/articles/compilers
https://blog.mountainrescue.net/winter/rope
http://thehighstreet.com/shops/bakery
https://www.southernhealth.org/clinics/dental
http://gardening.things.net/soil/compost
https://www.thonet-history.com/chairs/wood
http://www.wissenschaft-heute.net/de/physik
https://lesmontagnes.org/fr/randonnees
http://www.bibliothek.com/de/romane
https://thenationalpark.net/visit/rivers
http://www.theengineer.com/bridges/steel
https://school.northerntown.org/timetable/maths
http://blog.thehistorian.net/rome/senate
"""


#: Paths that say nothing about a site. Each host is also listed with one of them, so that they count neither way.
PLAIN_PATHS = ["/", "/en/1203", "/de/40817/", "/index.html", "/fr/6120.html", "/es/733", "/en/52718.html"]


def labelled_urls() -> list[tuple[str, int]]:
    """Each URL with 1 if it is to be blocked."""
    urls = [(url, label) for label, group in ((1, BLOCK), (0, ALLOW)) for url in group.split()]
    plain = [("/".join(url.split("/")[:3]) + PLAIN_PATHS[i % len(PLAIN_PATHS)], label) for i, (url, label) in enumerate(urls)]
    return urls + plain
